"""The two payment feeds and the adoption metrics derived from them."""

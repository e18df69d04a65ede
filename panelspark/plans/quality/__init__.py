"""Data quality checks for records that other jobs would silently drop, duplicate or misclassify."""

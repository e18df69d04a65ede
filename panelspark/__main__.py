"""Entry point for ``python -m panelspark`` and for ``spark-submit``."""

import sys

from panelspark.cli import main

sys.exit(main())

"""CLI entry point for ``python -m bylines`` and ``spark-submit``."""

import sys

from bylines.cli import main

sys.exit(main())

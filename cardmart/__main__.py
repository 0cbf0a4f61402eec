"""CLI entry point for `python -m cardmart` and spark-submit."""

import sys

from cardmart.cli import main

if __name__ == "__main__":
    sys.exit(main())

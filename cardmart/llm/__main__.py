"""CLI entry point. Run with `python -m cardmart.llm`, or pass this file to spark-submit."""

import sys

from cardmart.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())

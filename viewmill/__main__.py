"""Entry point for `python -m viewmill` and spark-submit."""

import sys

from viewmill.cli import main

if __name__ == "__main__":
    sys.exit(main())

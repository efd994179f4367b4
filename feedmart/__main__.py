"""Entry point for ``python -m feedmart`` and ``spark-submit``."""

import sys

from feedmart.cli import main

if __name__ == "__main__":
    sys.exit(main())

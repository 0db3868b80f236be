"""Entry point for ``python -m sparestock`` and for spark-submit."""

import sys

from sparestock.cli import main

if __name__ == "__main__":
    sys.exit(main())

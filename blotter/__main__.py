"""Entry point for ``python -m blotter``."""

import sys

from blotter.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""Command-line entry point. See ``python -m itemrank --help``."""

import sys

from itemrank.cli import main

if __name__ == "__main__":
    sys.exit(main())

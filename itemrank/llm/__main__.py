"""Run a corpus operator: ``python -m itemrank.llm --help``."""

import sys

from itemrank.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""Entry point for ``python -m tourledger``."""

import sys

from tourledger.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""Entry point for ``python -m eventledger`` and ``spark-submit``."""

import sys

from eventledger.cli import main

if __name__ == "__main__":
    sys.exit(main())

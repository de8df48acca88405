"""Entry point for ``python -m reelroute`` and ``spark-submit``."""

import sys

from reelroute.cli import main

if __name__ == "__main__":
    sys.exit(main())

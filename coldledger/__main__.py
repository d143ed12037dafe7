"""Entry point for ``python -m coldledger`` and ``spark-submit``."""

import sys

from coldledger.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""Entry point for ``python -m spotgrid`` and ``spark-submit``."""

import sys

from spotgrid.cli import main

if __name__ == "__main__":
    sys.exit(main())

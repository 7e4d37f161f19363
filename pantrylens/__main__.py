"""Entry point for ``python -m pantrylens`` and ``spark-submit``."""

import sys

from pantrylens.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""Entry point for `python -m recordfold` and spark-submit."""

import sys

from recordfold.cli import main

if __name__ == "__main__":
    sys.exit(main())

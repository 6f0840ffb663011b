"""Entry point for ``python -m sessionworth`` and for ``spark-submit``."""

import sys

from sessionworth.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""Entry point for ``python -m rosterspark`` and ``spark-submit``."""

import sys

from rosterspark.cli import main

if __name__ == "__main__":
    sys.exit(main())

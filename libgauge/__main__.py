"""Entry point for `spark-submit` and `python -m libgauge`."""

import sys

from libgauge.cli import main

if __name__ == "__main__":
    sys.exit(main())

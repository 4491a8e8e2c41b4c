"""Entry point for running the `claimloom` CLI with `spark-submit`."""

import sys

from claimloom.cli import main

if __name__ == "__main__":
    sys.exit(main())

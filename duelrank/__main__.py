"""Run a job: ``python -m duelrank JOB SOURCE [options]``."""

import sys

from duelrank.cli import main

if __name__ == "__main__":
    sys.exit(main())

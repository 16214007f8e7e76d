"""Run a job: ``python -m ebbline JOB DATA_DIR``."""

import sys

from ebbline.cli import main

if __name__ == "__main__":
    sys.exit(main())

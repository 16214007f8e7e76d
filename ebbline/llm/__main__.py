"""Run a corpus job: ``python -m ebbline.llm JOB DATA_DIR``."""

import sys

from ebbline import llm
from ebbline.catalogue import jobs_of
from ebbline.cli import main

if __name__ == "__main__":
    sys.exit(main(jobs=jobs_of("llm"), package=llm))

"""``python -m txrisk.llm <job> ...`` runs one of the corpus jobs."""

import sys

from txrisk.cli import jobs_of, main
from txrisk.llm import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=jobs_of(jobs)))

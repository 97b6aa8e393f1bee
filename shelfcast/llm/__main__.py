"""Run a corpus job from the command line."""

import sys

from shelfcast.cli import discover_jobs, main
from shelfcast.llm import jobs

if __name__ == "__main__":
    sys.exit(main(commands=discover_jobs(jobs)))

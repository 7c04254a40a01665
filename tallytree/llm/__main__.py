"""CLI entry point for the corpus jobs: `python -m tallytree.llm JOB --data-dir FOLDER`."""

import sys

from tallytree.cli import main
from tallytree.llm import jobs

if __name__ == "__main__":
    sys.exit(main(offered={name: getattr(jobs, name) for name in jobs.__all__}))

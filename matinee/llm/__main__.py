"""CLI entry point for the corpus jobs: ``python -m matinee.llm JOB DATA_DIR [options]``."""

from matinee.cli import main
from matinee.jobs import discover_jobs
from matinee.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))

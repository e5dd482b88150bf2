"""Command-line interface for the corpus jobs: `python -m cohortkit.llm JOB --data FOLDER`."""

from cohortkit.cli import main
from cohortkit.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])

"""Command-line entry point for the corpus queries. See ``python -m ebbline.llm --help``."""

from ebbline.cli import main
from ebbline.jobs import find_jobs_in_modules
from ebbline.llm import queries

if __name__ == "__main__":
    main(jobs=find_jobs_in_modules(queries))

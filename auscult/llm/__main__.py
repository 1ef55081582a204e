"""Command-line entry point for the corpus jobs: ``python -m auscult.llm <job> --data-dir ...``."""

from auscult.cli import main
from auscult.llm.jobs import JOBS

main(jobs={job.__name__: job for job in JOBS}, program="auscult.llm")

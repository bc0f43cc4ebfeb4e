"""Run a corpus job from the command line: ``python -m comeback.llm <job> --data-dir <folder> [options]``."""

from comeback.cli import main
from comeback.llm.jobs import JOBS

if __name__ == "__main__":
    main(offered={job.__name__: job for job in JOBS})

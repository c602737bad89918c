"""Entry point for running the corpus jobs with ``python -m affinity.llm`` or ``spark-submit``."""

from affinity.cli import main
from affinity.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS, prog="affinity.llm")

"""Entry point for ``python -m clicksieve.llm`` and ``spark-submit``."""

from clicksieve.llm.cli import parse_arguments, run
from clicksieve.session import build_session

if __name__ == "__main__":
    arguments = parse_arguments()
    with build_session() as spark:
        run(spark, arguments)

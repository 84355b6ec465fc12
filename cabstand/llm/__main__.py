"""Entry point for ``python -m cabstand.llm`` and for ``spark-submit``."""

import sys

from cabstand.llm.cli import run_operator

if __name__ == "__main__":
    sys.exit(run_operator())

"""Entry point for ``python -m cabstand`` and for ``spark-submit``."""

import sys

from cabstand.cli import main

if __name__ == "__main__":
    sys.exit(main())

"""Entry point for ``python -m lexmast.llm`` and ``spark-submit``."""

import sys

from lexmast.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())

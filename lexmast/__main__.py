"""Entry point for ``python -m lexmast`` and ``spark-submit``."""

import sys

from lexmast.cli import main

sys.exit(main())

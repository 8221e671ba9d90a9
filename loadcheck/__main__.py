"""Entry point for ``python -m loadcheck`` and ``spark-submit``."""

import sys

from loadcheck.cli import main

sys.exit(main())

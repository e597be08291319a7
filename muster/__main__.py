"""Entry point for ``python -m muster`` and ``spark-submit``."""

import sys

from muster.cli import main

sys.exit(main())

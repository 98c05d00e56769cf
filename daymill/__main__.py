"""Entry point for ``python -m daymill`` and ``spark-submit``."""

import sys

from daymill.cli import main

sys.exit(main())

"""Entry point for ``python -m tillstream`` and ``spark-submit``."""

import sys

from tillstream.cli.main import main

sys.exit(main())

"""Entry point for `python -m panelmill` and for spark-submit."""

from panelmill.cli import main

raise SystemExit(main())

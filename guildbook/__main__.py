"""CLI entry point. Run with ``python -m guildbook`` or pass this file to spark-submit."""

from guildbook.cli import main

raise SystemExit(main())

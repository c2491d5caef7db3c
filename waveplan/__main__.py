"""Entry point for ``python -m waveplan`` and ``spark-submit``."""

from waveplan.cli import main

if __name__ == "__main__":
    main()

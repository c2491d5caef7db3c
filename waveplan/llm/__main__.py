"""Entry point for ``python -m waveplan.llm`` and ``spark-submit``."""

from waveplan.llm.cli import main

if __name__ == "__main__":
    main()

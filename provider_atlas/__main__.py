"""Entry point for `python -m provider_atlas` and for `spark-submit`."""

from provider_atlas.cli import main

if __name__ == "__main__":
    main()

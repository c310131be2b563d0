"""Entry point for `python -m cuadre` and for `spark-submit`."""

from cuadre.cli import main

if __name__ == "__main__":
    main()

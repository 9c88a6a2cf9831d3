from quipuline.cli import main
from quipuline.llm import queries

if __name__ == "__main__":
    main(sources=[queries])

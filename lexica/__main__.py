"""``python -m lexica <command> ...``: the text-folder commands (see ``lexica.cli``)."""

from lexica.cli import main

main()

"""Command-line interface: ``python -m tallymill``. Every public function in a command module is a subcommand."""

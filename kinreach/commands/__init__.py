"""CLI subcommands. Each module's ``add_to`` registers its subcommands and their handlers."""

"""Load, merge and purge the seven warehouse tables built from the flat order feed."""

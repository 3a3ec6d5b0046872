"""The warehouse jobs. ``refresh.warehouse_full_refresh`` runs them all, in order."""

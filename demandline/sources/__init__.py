"""Schema-checked reads of the planning extract and snapshot writes of results."""

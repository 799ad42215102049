"""Build, export, import, shard and search nested ride documents."""

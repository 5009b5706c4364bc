SELECT alias, group_id, group_size FROM aliases

"""Labels stored in the tables. They are Portuguese because existing consumers filter on them."""

# Sides and results.
HOME = "MANDANTE"
AWAY = "VISITANTE"
DRAW = "EMPATE"

# Card colours.
YELLOW = "AMARELO"
RED = "VERMELHO"

# Table health statuses.
HEALTHY = "OK"
MISSING = "NAO_ENCONTRADA"
UNREADABLE = "ERRO"

# Task statuses in the audit log.
SUCCESS = "SUCCESS"
FAILED = "FAILED"

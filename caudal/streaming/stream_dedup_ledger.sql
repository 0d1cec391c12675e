SELECT DISTINCT * FROM core_movimientos

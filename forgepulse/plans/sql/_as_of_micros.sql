SELECT epoch_us(TIMESTAMP '2026-04-01 00:00:00')

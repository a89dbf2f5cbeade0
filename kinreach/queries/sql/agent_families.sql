SELECT ua, uafamily, osfamily, bids FROM agents WHERE ua IS NOT NULL

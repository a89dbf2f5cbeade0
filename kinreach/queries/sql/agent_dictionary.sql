SELECT uafamily, numua, bids FROM agent_dictionary

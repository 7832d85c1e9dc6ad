SELECT * FROM unscreened_returns

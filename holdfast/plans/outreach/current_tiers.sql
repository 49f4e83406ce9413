-- The exact tier of each current customer with a usable champion score.
-- uses: labelled_panel, monthly_tiers
FROM monthly_tiers WHERE datevalue = (SELECT max(datevalue) FROM labelled_panel)

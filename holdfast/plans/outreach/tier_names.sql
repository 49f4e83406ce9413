SELECT unnest(['P1 Call first', 'P2 Outbound', 'P3 Email/SMS', 'P4 Monitor']) AS risk_tier

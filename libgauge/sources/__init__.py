"""Where rows come from and go to: inputs with declared schemas, the repository API and committed tables."""

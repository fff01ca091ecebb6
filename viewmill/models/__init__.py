"""Models trained on the features: rankers, latent effects and audience clusters."""

-- uses: past_features
FROM past_features

-- uses: snapshot_arrivals
SELECT * FROM snapshot_arrivals

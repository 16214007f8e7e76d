-- The fragments that class a closure description, with the class that each one shows.
SELECT false AS voluntary, unnest([
    'décéd', 'decéd', 'deced', 'décdé', 'decde', 'passed away', 'faillite', 'contentieux', 'gelé', 'gele',
    'transferred', 'transferre', 'undesirable', 'délictueux', 'delictueux', 'refus de crédit', 'refus de credit',
    'refus d octroi', 'refus d''octroi'
]) AS keyword
UNION ALL
SELECT true, unnest([
    'tarification', 'chère', 'chere', 'délais', 'delais', 'non respect', 'personnel non interactif',
    'interactivite', 'réclamation', 'reclamation', 'recherche', 'convention avec une autre banque', 'cessation',
    'changement d employeur', 'changement d''employeur', 'non satisfied', 'dissatisfied', 'customer request',
    'requested'
])
